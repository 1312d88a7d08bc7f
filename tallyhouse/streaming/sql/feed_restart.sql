FROM {{feed_cross_check}}
