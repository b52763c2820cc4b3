"""Jobs that publish transit events to topics and read the topics back as tables."""
