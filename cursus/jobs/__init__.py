"""Jobs that write data, then read it back and return it.

``warehouse`` is the root path of the target warehouse; if none exists there, it is initialized from
the six tables in ``source``. ``output`` is the path of the store that a job publishes to. Both
default to a new folder on shared storage. A job never writes to ``source`` unless one of these
points to it.
"""
