import sys

from rxledger.cli import main

sys.exit(main())
