"""DataFrame transforms: the earned-hours calculation and skew-safe operators shared by jobs."""
