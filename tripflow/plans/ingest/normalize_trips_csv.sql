SELECT * EXCLUDE (well_formed) FROM ($delivered_trips) WHERE well_formed
