WITH walked AS ({{long_walk_of_requests}}) FROM ({{summary_of_walk}})
