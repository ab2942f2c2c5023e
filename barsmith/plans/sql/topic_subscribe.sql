SELECT topic, "partition", "offset", "key", value, "timestamp" FROM bar_messages
WHERE topic IN (SELECT symbol || '_topic' FROM watchlist WHERE symbol IS NOT NULL)
