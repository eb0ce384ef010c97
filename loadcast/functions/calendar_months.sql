-- The months that can be forecast, and how far each lies ahead of the run month.
SELECT moment::DATE AS month_start, year(moment)::INT AS yr, month(moment)::INT AS mo,
    date_diff('month', DATE '2016-06-01', moment::DATE) AS months_ahead
FROM generate_series(DATE '2012-07-01', DATE '2020-12-01', INTERVAL 1 MONTH) AS months(moment)
