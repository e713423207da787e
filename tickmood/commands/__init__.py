"""Job entry points for the CLI or a scheduler, taking paths, URIs and plain values as arguments.

Every public function of ``loads``, ``training``, ``reports`` and ``streams`` is a command, and its
parameters are the command's options.
"""
