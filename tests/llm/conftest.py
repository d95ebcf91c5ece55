import pytest

from tests.llm.support import generate_text


@pytest.fixture(autouse=True)
def few_partitions(set_conf):
    set_conf({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def odd_rows():
    """Return edge cases: nulls in every column, empty and long texts, duplicate rows and IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\v\f\r"),
        (903, "12 + 34 = 46"),
        (904, generate_text("long", 40_000)),
        (905, generate_text("twice", 30)),
        (905, generate_text("twice", 30)),
        (906, generate_text("one", 30)),
        (906, generate_text("other", 30)),
        (907, generate_text("bare", 30), None, None),
        (908, "\0 nul bytes \U0001f600 ▁ K İ\x1c "),
        (None, generate_text("nameless", 30)),
        (None, None, None, None),
    ]
