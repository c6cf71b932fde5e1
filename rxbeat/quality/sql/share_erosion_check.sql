WITH cells AS (
    SELECT pressured, month_id, sum(own) AS own, sum(coalesce(own, rival)) AS market
    FROM placed_market
    GROUP BY doctor_id, ta_name, month_id, pressured
    HAVING count(own) > 0
)
SELECT 100 * sum(own) FILTER (pressured AND month_no <= 6)
           / nullif(sum(market) FILTER (pressured AND month_no <= 6), 0) AS pressured_first,
       100 * sum(own) FILTER (pressured AND recency_rank <= 6)
           / nullif(sum(market) FILTER (pressured AND recency_rank <= 6), 0) AS pressured_last,
       100 * sum(own) FILTER (NOT pressured AND month_no <= 6)
           / nullif(sum(market) FILTER (NOT pressured AND month_no <= 6), 0) AS rest_first,
       100 * sum(own) FILTER (NOT pressured AND recency_rank <= 6)
           / nullif(sum(market) FILTER (NOT pressured AND recency_rank <= 6), 0) AS rest_last,
       coalesce(pressured_first - pressured_last > 5 AND abs(rest_last - rest_first) < 3, false) AS passed
FROM cells JOIN closed_months USING (month_id)
