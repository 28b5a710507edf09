"""DataFrame -> DataFrame building blocks.  Each accepts batch or streaming
input unless its docstring says otherwise."""
