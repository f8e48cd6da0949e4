"""Jobs that build the feature table from raw dose reports, weather readings and storm lists."""
