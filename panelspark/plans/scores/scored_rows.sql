-- The logged rows that have a 0/1 label and a probability.
SELECT *, (proba > 0.5)::INT AS predicted
FROM score_log
WHERE actual IN (0, 1) AND isfinite(proba) AND proba BETWEEN 0 AND 1
