from wordmill.jobs import main

main()
