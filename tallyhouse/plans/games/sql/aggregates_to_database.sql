FROM {{feed_backfill}}
