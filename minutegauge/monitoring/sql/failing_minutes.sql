SELECT event_ts, service FROM {{minute_totals}} WHERE errors >= 2 AND errors * 2 >= statuses
