import sys

from lendwise.cli import main

sys.exit(main())
