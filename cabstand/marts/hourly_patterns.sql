-- uses: exact_trips
SELECT
    date_trunc('month', pickup_date)::DATE AS pickup_month,
    pickup_hour, time_of_day, is_rush_hour, is_weekend,
    count(*) AS total_trips,
    sum(passenger_count)::BIGINT AS total_passengers,
    round(sum(km) // count(*), -7) / 1e9 AS avg_distance_km,
    round(sum(mins) // count(*), -8) / 1e9 AS avg_duration_min,
    round(sum(kmh) // count(*), -8) / 1e9 AS avg_speed_kmh,
    round(sum(fare) // count(*), -7) / 1e9 AS avg_fare,
    round(sum(fare) * 1000000000 // nullif(sum(km), 0), -7) / 1e9 AS avg_fare_per_km,
    round(sum(billed) // count(*), -7) / 1e9 AS avg_total_amount,
    round(sum(billed), -7) / 1e9 AS total_revenue,
    round(sum(tip_pct) // count(tip_pct), -7) / 1e9 AS avg_tip_pct_card,
    count(*) FILTER (is_airport_trip) AS airport_trips,
    round(sum(airport_pct) // count(*), -7) / 1e9 AS airport_trip_pct
FROM exact_trips
GROUP BY ALL
