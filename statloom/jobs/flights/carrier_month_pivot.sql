WITH counts AS (SELECT carrier, month, count(*) AS n FROM flights GROUP BY 1, 2)
SELECT carrier,
       max(n) FILTER (month = 1) AS month_1, max(n) FILTER (month = 2) AS month_2,
       max(n) FILTER (month = 3) AS month_3, max(n) FILTER (month = 4) AS month_4,
       max(n) FILTER (month = 5) AS month_5, max(n) FILTER (month = 6) AS month_6,
       max(n) FILTER (month = 7) AS month_7, max(n) FILTER (month = 8) AS month_8,
       max(n) FILTER (month = 9) AS month_9, max(n) FILTER (month = 10) AS month_10,
       max(n) FILTER (month = 11) AS month_11, max(n) FILTER (month = 12) AS month_12,
       first(month ORDER BY n DESC, month) FILTER (month BETWEEN 1 AND 12) AS busiest_month
FROM counts
GROUP BY carrier
