"""Readers and writers: entity exports, landing folders, archives, topics and stores."""
