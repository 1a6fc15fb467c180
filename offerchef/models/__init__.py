"""Chat models: the interface that jobs call, a hosted client, and stubs for dry runs."""
