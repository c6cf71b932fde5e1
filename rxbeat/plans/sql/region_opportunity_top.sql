SELECT * FROM region_quadrant WHERE white_space_rank <= 8
