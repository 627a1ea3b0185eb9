-- uses: ranked_trips
SELECT * EXCLUDE (trip, place) FROM ranked_trips WHERE place = 1
