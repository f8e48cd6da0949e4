"""Jobs that train, validate and explain the completion drop classifier."""
