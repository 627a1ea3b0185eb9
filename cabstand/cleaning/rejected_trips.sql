-- uses: screened_trips
SELECT * FROM screened_trips WHERE failed_rules <> ''
