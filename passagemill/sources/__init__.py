"""I/O for input tables, CSV, date-partitioned snapshots, directory trees and external sinks."""
