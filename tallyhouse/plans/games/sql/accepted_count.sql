SELECT count(*) AS events FROM {{accepted_messages}}
