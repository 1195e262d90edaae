SELECT *
FROM segment_trend_report
LEFT JOIN (
    SELECT physicalid, max(year(loaded_at))::INTEGER AS last_delivery FROM located_tickets GROUP BY physicalid
) USING (physicalid)
