-- uses: regional_calendars
SELECT * EXCLUDE (region) FROM regional_calendars WHERE region = 'atlantic'
