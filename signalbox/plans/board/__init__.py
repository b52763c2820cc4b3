"""Status board jobs: the train at each platform, station entry counts and the weather."""
