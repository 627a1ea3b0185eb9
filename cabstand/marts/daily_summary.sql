-- uses: exact_trips
SELECT
    date_trunc('month', pickup_date)::TIMESTAMP AS pickup_month,
    pickup_date, pickup_day_of_week, is_weekend, pickup_borough,
    count(*) AS total_trips,
    sum(passenger_count)::BIGINT AS total_passengers,
    round(sum(riders) // count(*), -7) / 1e9 AS avg_nb_passengers,
    round(sum(km) // count(*), -7) / 1e9 AS avg_distance_km,
    round(sum(mins) // count(*), -8) / 1e9 AS avg_duration_min,
    round(sum(price) // count(*), -7) / 1e9 AS avg_fare_per_km,
    round(sum(card_tip) // count(card_tip), -7) / 1e9 AS avg_tip_amount_card,
    round(sum(tip_pct) // count(tip_pct), -7) / 1e9 AS avg_tip_pct_card,
    round(sum(billed) // count(*), -7) / 1e9 AS avg_total_amount,
    round(sum(billed), -7) / 1e9 AS total_revenue,
    count(*) FILTER (is_airport_trip) AS airport_trips,
    round(sum(airport_pct) // count(*), -7) / 1e9 AS airport_trip_pct
FROM exact_trips
GROUP BY ALL
