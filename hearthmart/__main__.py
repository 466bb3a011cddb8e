import sys

from hearthmart.cli import main

sys.exit(main())
