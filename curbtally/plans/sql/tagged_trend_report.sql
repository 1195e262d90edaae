SELECT physicalid, $yearly_counts, $slope AS ols_coef FROM tagged_year_counts GROUP BY physicalid
