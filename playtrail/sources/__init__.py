"""Sources and sinks: table folders, the raw CSV feed, the lake layout and the warehouse."""
