from siftwork.cli import main

main()
