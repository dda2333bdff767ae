import sys

from tickertone.cli import main

sys.exit(main())
