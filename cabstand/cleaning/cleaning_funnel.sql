-- uses: rejected_trips, ranked_trips
SELECT
    _source_file, outcome, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY _source_file) AS share
FROM (
    SELECT _source_file, split_part(failed_rules, ',', 1) AS outcome FROM rejected_trips
    UNION ALL
    SELECT _source_file, if(place = 1, 'kept', 'duplicate') FROM ranked_trips
)
GROUP BY _source_file, outcome
