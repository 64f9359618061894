"""Fast approximations for exploratory analysis, using sketches, coarse grids and samples."""
