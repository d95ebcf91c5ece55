SELECT * FROM txn_lines
