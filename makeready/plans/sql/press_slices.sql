SELECT * EXCLUDE (stage) REPLACE (setup_h::DOUBLE AS setup_h, run_h::DOUBLE AS run_h)
FROM stage_slices
WHERE stage = 201
