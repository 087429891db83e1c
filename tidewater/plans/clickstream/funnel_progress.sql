-- Sessions per furthest shopping step.
SELECT latest_ecommerce_progress, CAST(COUNT(*) AS BIGINT) AS sessions
FROM (
    SELECT fullVisitorId, visitId,
           MAX(list_max(list_transform(hits, lambda h: TRY_CAST(h.eCommerceAction.action_type AS BIGINT))))
               AS latest_ecommerce_progress
    FROM web_sessions
    WHERE len(hits) > 0
    GROUP BY fullVisitorId, visitId
)
GROUP BY latest_ecommerce_progress
