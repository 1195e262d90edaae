SELECT *, y2015 + y2016 + y2017 + y2018 + y2019 AS tickets
FROM segment_dimension
JOIN segment_trend_report USING (physicalid)
