"""Sources and sinks: topic tables and live topics, rate and replay streams, progress logs."""
