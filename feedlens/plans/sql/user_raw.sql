-- Raw users: the landed user feed.
SELECT * FROM user_feed
