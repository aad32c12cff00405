"""Jobs and ready-made reports.

``reports`` holds one function per published result, each taking a session
and the folder that holds the input tables. ``layers`` holds the jobs that
write the bronze, silver and gold layers in dependency order.
"""
