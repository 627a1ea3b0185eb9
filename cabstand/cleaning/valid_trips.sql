-- uses: screened_trips
SELECT * EXCLUDE (failed_rules) FROM screened_trips WHERE failed_rules = ''
