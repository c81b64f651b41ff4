"""Pipeline health monitoring for polls, the topic, loads, the news table and the report."""
