$limited_lookup_join
