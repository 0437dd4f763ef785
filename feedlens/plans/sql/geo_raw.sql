-- Raw locations: the landed location feed.
SELECT * FROM geo_feed
