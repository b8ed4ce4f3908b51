-- Every hour with the three time-of-day choices that include it.
SELECT hour::INTEGER AS hour, unnest([
    'all day',
    ['night (12am-6am)', 'morning (6am-12pm)', 'afternoon (12pm-6pm)', 'evening (6pm-12am)'][hour // 6 + 1],
    lower(strftime(make_timestamp(hour * 3600000000), '%-I%p'))
]) AS time_of_day
FROM range(24) hours(hour)
