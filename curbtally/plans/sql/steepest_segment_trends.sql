SELECT borocode, if(ols_coef > 0, 'rising', 'falling') AS direction,
    (row_number() OVER (PARTITION BY borocode, ols_coef > 0 ORDER BY abs(ols_coef) DESC, physicalid))::INTEGER AS place,
    physicalid, full_stree, tickets, ols_coef
FROM counted_segments
WHERE ols_coef != 0
QUALIFY place <= 20
