-- Raw pins: the landed pin feed.
SELECT * FROM pin_feed
