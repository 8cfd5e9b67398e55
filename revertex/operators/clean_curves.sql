-- One point per portfolio and time; missing equities dropped, the largest repeat kept.
-- NaN is tested on the text form: some engines fold isnan() away using the file's min/max statistics.
SELECT portfolio_id, ts, max(equity) AS equity
FROM equity_curves WHERE equity IS NOT NULL AND lower(equity::VARCHAR) NOT LIKE '%nan'
GROUP BY portfolio_id, ts
