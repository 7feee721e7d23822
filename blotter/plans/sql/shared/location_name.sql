replace(regexp_replace(location, '[\t-\r ]+', ' ', 'g'), 'PLACE', 'PL')
