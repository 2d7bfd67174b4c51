from tallyplane.cli import main

main()
