SELECT p.ind, p.unique_id, p.category, p.poster_name, p.follower_count, g.country, g.coordinates, g.timestamp,
       u.user_name, u.age, u.date_joined
FROM clean_pin p LEFT JOIN clean_geo g ON p.ind = g.ind LEFT JOIN clean_user u ON p.ind = u.ind
