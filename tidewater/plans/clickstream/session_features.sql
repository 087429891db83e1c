-- Nine-feature first-visit rows with labels over the whole export span.
WITH labels AS (
    SELECT fullVisitorId,
           CAST(MAX(CASE WHEN totals.transactions > 0 AND totals.newVisits IS NULL THEN 1 ELSE 0 END) AS INTEGER)
               AS will_buy_on_return_visit
    FROM web_sessions
    GROUP BY fullVisitorId
),
feature_rows AS (
    SELECT fullVisitorId || '-' || CAST(visitId AS VARCHAR) AS unique_session_id,
           fullVisitorId,
           visitId,
           list_max(list_transform(hits, lambda h: TRY_CAST(h.eCommerceAction.action_type AS BIGINT)))
               AS latest_ecommerce_progress,
           COALESCE(totals.bounces, 0) AS bounces,
           COALESCE(totals.timeOnSite, 0) AS time_on_site,
           COALESCE(totals.pageviews, 0) AS pageviews,
           trafficSource.source AS source,
           trafficSource.medium AS medium,
           channelGrouping,
           device.deviceCategory AS deviceCategory,
           COALESCE(geoNetwork.country, '') AS country
    FROM web_sessions
    WHERE totals.newVisits = 1 AND date BETWEEN '20160801' AND '20170801' AND len(hits) > 0
)
SELECT DISTINCT unique_session_id, f.fullVisitorId, visitId, will_buy_on_return_visit, latest_ecommerce_progress,
       bounces, time_on_site, pageviews, source, medium, channelGrouping, deviceCategory, country
FROM feature_rows f
JOIN labels l ON f.fullVisitorId = l.fullVisitorId
