-- Per clinic and event month: distinct intake messages by calendar days between event and arrival.
WITH messages AS (SELECT DISTINCT intake_id, clinic_id, event_at, arrived_at FROM delivery_intake),
delays AS (SELECT clinic_id, CAST(date_trunc('month', event_at) AS DATE) AS event_month,
                  date_diff('day', CAST(event_at AS DATE), CAST(arrived_at AS DATE)) AS delay
           FROM messages)
SELECT clinic_id, event_month,
       count(*) AS n_messages,
       count(*) FILTER (WHERE delay <= 0) AS n_same_day,
       count(*) FILTER (WHERE delay = 1) AS n_one_day,
       count(*) FILTER (WHERE delay BETWEEN 2 AND 3) AS n_two_to_three_days,
       count(*) FILTER (WHERE delay BETWEEN 4 AND 7) AS n_four_to_seven_days,
       count(*) FILTER (WHERE delay > 7) AS n_over_seven_days
FROM delays
GROUP BY clinic_id, event_month
