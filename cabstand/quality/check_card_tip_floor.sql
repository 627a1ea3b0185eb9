-- uses: daily_summary
SELECT
    pickup_month,
    avg(avg_tip_pct_card) AS monthly_avg_tip_pct,
    sum(avg_tip_pct_card::DECIMAL(27, 2)) < 15 * count(avg_tip_pct_card) AS is_violation
FROM daily_summary
WHERE pickup_borough = 'Manhattan'
GROUP BY pickup_month
HAVING monthly_avg_tip_pct IS NOT NULL
