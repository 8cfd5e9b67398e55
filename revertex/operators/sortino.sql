-- Mean daily return over the root mean square of the negative part, times the square root of 252.
SELECT portfolio_id,
       CASE WHEN avg(least(ret, 0) * least(ret, 0)) > 0
            THEN avg(ret) / sqrt(avg(least(ret, 0) * least(ret, 0))) * sqrt(252) END AS sortino
FROM period_returns WHERE kind = 'day' GROUP BY portfolio_id
