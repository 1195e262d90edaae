SELECT physicalid, $yearly_counts, $slope AS ols_coef
FROM segment_dimension
LEFT JOIN segment_year_counts USING (physicalid)
GROUP BY physicalid
