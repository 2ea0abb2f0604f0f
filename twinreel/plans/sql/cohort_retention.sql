-- uses: activity
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_id, date_trunc('week', min(event_time))::DATE AS cohort_week FROM activity GROUP BY user_id)
)
SELECT cohort_week, ((event_time::DATE - cohort_week) // 7)::INT AS weeks_later, cohort_size,
       count(DISTINCT user_id) AS n_active, count(DISTINCT user_id) / cohort_size AS retained_share
FROM activity JOIN cohorts USING (user_id)
GROUP BY cohort_week, weeks_later, cohort_size
