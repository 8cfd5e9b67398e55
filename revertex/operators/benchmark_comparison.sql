-- Daily returns of each curve against the LGX index: excess return, correlation and beta.
WITH idx AS (
    SELECT DISTINCT session, ret FROM index_returns WHERE index_code = 'LGX' AND ret IS NOT NULL
)
SELECT p.portfolio_id, count(*) AS n_days, avg(p.ret - i.ret) AS excess_return,
       CASE WHEN count(*) >= 2 AND var_samp(i.ret) > 0 AND var_samp(p.ret) > 0 THEN corr(p.ret, i.ret) END AS correlation,
       CASE WHEN count(*) >= 2 AND var_samp(i.ret) > 0 THEN covar_samp(p.ret, i.ret) / var_samp(i.ret) END AS beta
FROM period_returns AS p JOIN idx AS i ON i.session = p.period_start
WHERE p.kind = 'day'
GROUP BY p.portfolio_id
