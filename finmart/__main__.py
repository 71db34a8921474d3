"""``python -m finmart``: see :mod:`finmart.cli`."""

from finmart.cli import main

main()
