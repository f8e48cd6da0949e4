"""Jobs that update and export stored dose tables."""
