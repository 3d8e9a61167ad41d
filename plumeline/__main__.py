from plumeline.cli import main

main()
