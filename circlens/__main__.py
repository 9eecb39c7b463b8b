"""``python -m circlens <job> ...`` runs a scheduled job; see ``circlens.cli``."""

from circlens.cli import main

main()
