FROM {{message_index}} WHERE casino IS NOT NULL
