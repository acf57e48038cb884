"""Table writes: replace, staging, month restatement, audit and archive logs."""

from feedhouse.sinks.warehouse import Warehouse

__all__ = ["Warehouse"]
