WITH spans AS (
    SELECT regional_office, date_trunc('month', engage_date) AS opens,
           date_trunc('month', close_date) AS closes
    FROM deals JOIN sales_teams USING (sales_agent)
    WHERE engage_date <= coalesce(close_date, engage_date)
),
calendar AS (
    SELECT regional_office,
           unnest(generate_series(min(opens), max(coalesce(closes, opens)), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM spans
    GROUP BY regional_office
)
SELECT regional_office, month_start,
       count(*) FILTER (opens = month_start) AS opened,
       count(*) FILTER (closes = month_start) AS closed,
       count(*) FILTER (opens <= month_start AND coalesce(closes > month_start, true))
           AS open_at_end
FROM calendar JOIN spans USING (regional_office)
GROUP BY regional_office, month_start
